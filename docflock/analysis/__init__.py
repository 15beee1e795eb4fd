"""Reports for selecting, evaluating and interpreting a clustering."""
