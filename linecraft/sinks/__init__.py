"""Sinks: headerless 'key TAB value' text output."""
