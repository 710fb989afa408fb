"""Readers and writers: corpus exports, chat lines, bus envelopes, trial logs."""
