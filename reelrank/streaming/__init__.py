"""The trending stream and the snapshot format it publishes."""
