"""Structured Streaming jobs over keyed event and request streams."""
