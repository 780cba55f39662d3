"""Entry point for ``python -m funnelmart``."""

from funnelmart.cli import main

if __name__ == "__main__":
    main()
