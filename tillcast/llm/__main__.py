from tillcast.llm.cli import main

main()
