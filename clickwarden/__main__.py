from clickwarden.cli import main

main()
