"""Statistical models trained on the 15-minute light levels."""
