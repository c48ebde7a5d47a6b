from ridegauge.cli import main

main()
