"""Row-level column expressions that behave the same with ANSI mode on or off."""
