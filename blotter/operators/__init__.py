"""Domain-agnostic DataFrame operators, designed so that a hot key cannot overload a single task."""
