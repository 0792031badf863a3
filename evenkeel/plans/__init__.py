"""End-to-end jobs. Each takes its input and an output folder, and writes its results there under fixed names."""
