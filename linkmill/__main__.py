from linkmill.cli import main

main()
