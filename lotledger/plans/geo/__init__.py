"""Property geocoding and spatial price analysis."""
