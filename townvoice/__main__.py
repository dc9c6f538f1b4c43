from townvoice.cli import main

main()
