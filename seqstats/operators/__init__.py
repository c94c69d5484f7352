"""DataFrame -> DataFrame operators. Compose them with ``DataFrame.transform``."""
