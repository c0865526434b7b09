"""Jobs that calculate charges from banded energy."""
