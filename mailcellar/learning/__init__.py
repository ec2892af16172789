"""Models trained on the archive: junk filtering, folder suggestion, search ranking and topic clustering."""
