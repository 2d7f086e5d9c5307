"""Jobs for the message feed, which delivers results, quote events and probes at least once."""
