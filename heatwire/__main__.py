from heatwire.cli import main

main()
