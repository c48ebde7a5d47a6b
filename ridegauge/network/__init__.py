"""Graph analysis of the timetable: proximity, connectivity, reachability and routing."""
