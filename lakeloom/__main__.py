"""``python -m lakeloom`` runs the command line (see :mod:`lakeloom.cli`)."""

from lakeloom.cli import main

main()
