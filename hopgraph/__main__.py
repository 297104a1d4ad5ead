"""Entry point for `python -m hopgraph` and spark-submit."""

from hopgraph.cli import main

if __name__ == "__main__":
    main()
