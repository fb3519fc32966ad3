from hoopstar.cli import main

main()
