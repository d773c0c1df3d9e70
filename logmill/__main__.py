"""Entry point for ``python -m logmill`` and ``spark-submit logmill/__main__.py``."""

from logmill.cli import main

if __name__ == "__main__":
    main()
