"""Jobs that read the stored event topic as a table and compare it with the incidents."""
