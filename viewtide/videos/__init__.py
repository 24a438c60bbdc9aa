"""Reports on videos: uploads, performance, tags and changes between readings."""
