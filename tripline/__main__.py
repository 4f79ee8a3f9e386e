"""Entry point for `python -m tripline`."""

from tripline.cli import main

if __name__ == "__main__":
    main()
