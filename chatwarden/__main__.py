"""Entry point for `python -m chatwarden` and for `spark-submit`."""

import sys

from chatwarden.cli import main

sys.exit(main())
