from luxfield.llm.cli import main

main()
