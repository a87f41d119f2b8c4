"""DataFrame transformations that turn archived pages into the snapshot, plus general-purpose operators."""
