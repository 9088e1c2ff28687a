"""Generic DataFrame operators that know column names, not retail."""
