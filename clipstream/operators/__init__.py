"""DataFrame -> DataFrame operators; the same stateless ones serve streams."""
