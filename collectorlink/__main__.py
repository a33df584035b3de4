from collectorlink.cli import main

main()
