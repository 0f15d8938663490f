"""Structured Streaming jobs over the flight-line feed, flights and quotes.

Streams read files as they land in a folder. Every query has a checkpoint, so a stop and a
restart neither loses nor repeats output. Bounded replays finish with an end-of-input signal
that closes the last event-time windows.
"""
