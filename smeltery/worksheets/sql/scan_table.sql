FROM $silver_locations
