from infolens.cli import main

main()
