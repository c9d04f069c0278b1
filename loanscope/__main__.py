"""Entry point for ``python -m loanscope``."""

from loanscope.cli import main

if __name__ == "__main__":
    main()
