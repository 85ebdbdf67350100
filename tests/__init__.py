"""Tests for ledgerfold."""
