"""Entry point for ``python -m millwright.llm``."""

import sys

from millwright.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
