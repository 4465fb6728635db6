from trialhouse.llm.cli import main

main()
