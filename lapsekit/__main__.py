from lapsekit.cli import main

main()
