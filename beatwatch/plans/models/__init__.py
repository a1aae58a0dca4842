"""Models trained on historical incident data."""
