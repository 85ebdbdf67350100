"""Operators that turn a web crawl into training data. The rest of the library does not use them."""

from ledgerfold.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
