"""Run the text jobs' command line: ``python -m meterspark.llm``, or submit this file."""

from meterspark.llm.cli import main

if __name__ == "__main__":
    main()
