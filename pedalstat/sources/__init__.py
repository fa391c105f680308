"""Line sources and sinks, the raw line tables, and committed outputs."""
