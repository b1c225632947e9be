SELECT DISTINCT orig_src FROM barriers
