"""Models trained on page titles and traffic."""
