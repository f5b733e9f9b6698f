from holdfast.llm.cli import main

main()
