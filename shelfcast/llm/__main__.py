from shelfcast.llm.cli import main

main()
