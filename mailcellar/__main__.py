from mailcellar.cli import main

main()
