from ordinal.cli import main

main()
