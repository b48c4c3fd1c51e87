from luxfield.cli import main

main()
