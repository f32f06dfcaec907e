"""Keeping the published views current while fact rows keep arriving."""
