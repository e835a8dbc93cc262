import sys

from feedmend.cli import main

sys.exit(main())
