"""Apply change feeds of inserts, updates, deletes and id changes as if the requests ran sequentially."""

__all__ = []
