"""The total compensation report: salary, variable pay, equity and loans per employee over ten reporting windows."""
