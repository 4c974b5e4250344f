SELECT seq, kind, path, problem FROM problems
