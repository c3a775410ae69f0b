"""Text operators for preparing training corpora: filtering, de-duplication, tokenising, sharding."""
