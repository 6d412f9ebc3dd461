"""Graph analyses of the flight network, with airports as nodes and flights as edges."""
