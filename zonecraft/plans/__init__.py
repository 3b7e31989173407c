"""Jobs built from the sources, functions and operators of the package."""
