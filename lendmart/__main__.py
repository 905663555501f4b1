from lendmart.cli import main

main()
