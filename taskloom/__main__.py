"""Run a job from the command line: `python -m taskloom --help`."""

from taskloom.cli import main

if __name__ == "__main__":
    main()
