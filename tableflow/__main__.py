"""``python -m tableflow``: see :mod:`tableflow.cli`."""

from tableflow.cli import main

main()
