from tracegrade.cli import main

main()
