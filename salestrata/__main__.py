from salestrata.cli import main

main()
