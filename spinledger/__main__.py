"""Entry point for ``python -m spinledger`` and spark-submit."""

from spinledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
