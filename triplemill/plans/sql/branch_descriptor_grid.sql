SELECT s AS branch, descriptor FROM parent, active_topic WHERE o = {chebi:24431}
