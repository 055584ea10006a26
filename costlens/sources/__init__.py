"""Typed input readers, snapshot and decision handling, and table sinks."""
