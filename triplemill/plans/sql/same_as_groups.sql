SELECT term, representative, group_size FROM alias_group
