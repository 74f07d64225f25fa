"""A bounded table from pieces of text to their token ids."""

from __future__ import annotations


class PieceCache(dict):
    """Looks a piece up, or has ``encode`` make its ids and keeps them.

    Holds at most ``most`` pieces: when full it starts anew, which costs time only."""

    def __init__(self, encode, most: int = 500_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids
